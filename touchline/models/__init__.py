"""Outcome models built on MLlib.

Every fitted model is a plain `PipelineModel` that takes rows with the feature columns and adds `p_home_win`,
`p_draw`, `p_away_win` and `prediction`. Saving it also persists its feature order, class order and calibration.
"""
