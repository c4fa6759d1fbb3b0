"""Catalogue loads, reports and the runnable jobs built from them."""
