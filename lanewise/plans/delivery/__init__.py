"""Carrier delivery performance, root-cause analysis and recommended actions."""
