"""Models trained on all teams' match logs or on forecasts."""
