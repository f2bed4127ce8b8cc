SELECT feature_a, feature_b, n, r FROM $measure_pairs WHERE feature_a < feature_b
