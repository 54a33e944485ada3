"""Training, scoring and evaluation of models that estimate occupancy from CO2."""
