-- The exact figures that the audience estimate approximates.
SELECT genre_id, period, count(*) AS reviews, count(DISTINCT user_id) AS readers
FROM (SELECT genre_id, user_id, unnest([strftime(created, '%Y-%m'), 'all']) AS period
      FROM current_reviews JOIN genre_links USING (book_id) WHERE user_id IS NOT NULL AND created IS NOT NULL)
GROUP BY ALL
