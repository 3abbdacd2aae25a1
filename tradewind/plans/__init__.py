"""Jobs that build and update the star schema tables."""
