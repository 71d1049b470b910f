"""Graph analyses: vehicle collision networks, crash hotspots and person record linkage."""
