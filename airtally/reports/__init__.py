"""Reports on device health, room usage and air quality."""
