"""Reports implemented as side-effect-free DataFrame transformations over the stored tables."""
