-- The usual numbers of new shares for an old one.
SELECT unnest([ratio, 1 / ratio]) AS split
FROM unnest([2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100]::DOUBLE[]) AS whole (ratio)
UNION ALL VALUES (1.5), (2.5)
