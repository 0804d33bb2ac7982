"""DataFrame transformations that clean and analyse listings."""
