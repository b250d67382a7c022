"""Column expressions and two Arrow UDFs that fit one model per small point set."""
