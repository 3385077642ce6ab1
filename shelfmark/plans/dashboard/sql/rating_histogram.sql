SELECT bin, (1 + 0.08 * bin)::DOUBLE AS bin_low, (1.08 + 0.08 * bin)::DOUBLE AS bin_high, count(*) AS books
FROM (SELECT least((round(average_rating * 100)::INT - 100) // 8, 49) AS bin FROM shown_books) GROUP BY bin
