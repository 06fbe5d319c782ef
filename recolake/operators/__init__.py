"""Generic distributed operators, independent of the movie and rating domain."""
