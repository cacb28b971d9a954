"""Jobs on scans of handwritten digits, from raw pixels to a trained classifier."""
