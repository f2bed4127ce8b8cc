"""Risk models trained on distributed data.

Tuning a scorecard takes dozens of fits on the same dataset, and at scale the number of passes over the
data dominates the cost. The learners therefore accept a list of trials and share each pass across them.
"""
