"""The prospect model: summaries, scores, grades and related reports."""
