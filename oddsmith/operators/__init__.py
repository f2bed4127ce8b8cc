"""DataFrame operators for each step of building, applying and monitoring a scorecard.

Operators are independent of any specific table. Fitting is eager and collects only statistics whose
size depends on the number of features and bins; applying a fitted result is lazy.
"""
