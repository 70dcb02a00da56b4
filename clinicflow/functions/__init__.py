"""Column-expression helpers: lenient parsing, text normalisation, exact money math, calendar."""
