"""Raw scene processing: band stacking, calibration, angles, EVI computation and warping."""
