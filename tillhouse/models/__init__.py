"""Models of customers, orders and demand.

Each predictive model is trained only on orders dated on or before its cutoff, and has a function that
evaluates it on later, held-out data against a simple baseline.
"""
