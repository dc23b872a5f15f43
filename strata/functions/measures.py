"""Expressions for monetary aggregates and distances."""

EARTH_RADIUS_KM = 6371


def money_sum(amount: str) -> str:
    """Compute the exact sum as decimal(38,2), the type used for all monetary totals."""
    return f"CAST(sum({amount}) AS decimal(38,2))"


def money_mean(amount: str) -> str:
    """Compute the unrounded mean; ``avg`` on a decimal adds only four digits of scale."""
    return f"try_divide(CAST(sum({amount}) AS double), count({amount}))"


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Compute the haversine distance between points given in degrees; null if any input is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the value above 1, where asin is undefined.
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"
