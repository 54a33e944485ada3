['co2_value', 'm3', 'm2', 'co2_change_30s', 'co2_change_60s', 'co2_change_300s', 'co2_change_900s',
 'co2_change_30s_rel', 'co2_change_60s_rel', 'co2_change_300s_rel', 'co2_change_900s_rel']
