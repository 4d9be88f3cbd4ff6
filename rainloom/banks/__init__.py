"""Feature banks: families of features computed over a sliding window of a single measure."""
