"""Models trained on listings: prices, traction, brands, accessories and segments."""
