"""Unit economics of a seller on two marketplaces, WB and OZ.

Amounts ending in ``_op`` are at the seller's own price; those ending in ``_spp`` are after the
marketplace's discount.
"""
