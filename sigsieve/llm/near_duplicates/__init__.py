"""Group near duplicates: MinHash bands, odd sketches, exact checks, and connected components."""
