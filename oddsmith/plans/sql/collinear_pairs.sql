SELECT feature_b AS drop_feature, feature_a AS corr_feature, r FROM $measure_pairs WHERE in_table_order AND abs(r) > 0.8
