"""Cloud detection, cloud shadow detection and class mask generation."""
