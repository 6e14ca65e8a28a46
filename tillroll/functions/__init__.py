"""Column builders shared by the analyses."""

from tillroll.functions.cleaning import is_iso_date, is_product_code, strip_blanks
from tillroll.functions.points import bonus_product, points, unit_points

__all__ = ["bonus_product", "is_iso_date", "is_product_code", "points", "strip_blanks", "unit_points"]
