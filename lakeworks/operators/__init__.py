"""DataFrame transformations and the multi-step jobs built from them."""
