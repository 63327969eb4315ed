"""Graph jobs on co-purchased products and on accounts that share contact details."""
