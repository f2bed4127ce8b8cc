SELECT bureau, threshold, cum_bad / all_bad AS tpr, cum_good / all_good AS fpr, tpr - fpr AS ks_gap FROM $thresholds
