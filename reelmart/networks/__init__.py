"""Graph analyses of the relationships between companies and movies."""
