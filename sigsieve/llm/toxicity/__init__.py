"""Score texts for toxicity: lexicons, dense features, and calibrated boosted trees."""
