"""Cleaning transformations for price bars, companies and sales, and audits of dropped rows."""
