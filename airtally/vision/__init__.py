"""Camera jobs: photos, detected objects, depth maps and room extents."""
