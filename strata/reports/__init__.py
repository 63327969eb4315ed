"""Sales reports over the latest version of every order, customer and product."""
