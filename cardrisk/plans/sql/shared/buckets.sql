SELECT high, lag(high, 1, 0) OVER (ORDER BY high) AS low, if(isinf(high), '+Inf', format('{:.0f}', high)) AS tag
FROM unnest([5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000, 'inf'::DOUBLE]) bounds(high)
