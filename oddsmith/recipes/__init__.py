"""An end-to-end MLlib pipeline that builds a scorecard from any raw table, with configurable thresholds.

``settings`` defines the recipe configuration, ``stages`` implements the steps, and ``pipeline`` assembles them.
"""
