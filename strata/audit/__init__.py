"""Table audit reports derived from commit logs alone."""
