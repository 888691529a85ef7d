"""Run history analysis: score summaries and trends, chart data and retrospective scoring."""
