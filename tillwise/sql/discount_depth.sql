-- A discount fraction as a percentage, rounded up to the next step; exact steps stay.
(fraction DOUBLE)
RETURNS DOUBLE
RETURN ceil(fraction * (100 / $discount_step) - abs(fraction * (100 / $discount_step)) * $noise) * $discount_step
