"""Jobs that process training run artifacts: worker weights and logged scores."""
