"""Plans: the load pipeline and the analyses composed from the operators."""
