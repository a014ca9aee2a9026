"""Analytic operators, one module per business area."""
