-- uses: collect_measurements
SELECT * FROM measurements
UNION ALL
SELECT * FROM collect_measurements ANTI JOIN measurements USING (measurement_id)
