"""Reports on customers, products, revenue and orders.

Reports built on the sales fact inherit its semantics: revenue is the sum of unit prices, and
duplicate rows fan out. The other reports deduplicate to the latest row per order or sale.
"""
