"""KPIs and chart data for the e-commerce dashboard."""
