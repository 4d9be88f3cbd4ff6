"""Hand-crafted time series features, declared as `Features` and computed by `derive_features`."""
