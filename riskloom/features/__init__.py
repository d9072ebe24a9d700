"""Credit features: one block per history source, and the matrix that joins them to the applicants."""
