"""Fitted transforms, feature selection, class rebalancing and classifiers for feature matrices."""
