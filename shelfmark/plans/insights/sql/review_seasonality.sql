SELECT period_type, period, count(*) AS reviews, avg(stars) AS mean_stars
FROM (SELECT stars, unnest(['month', 'weekday']) AS period_type, unnest([month(created), isodow(created)]) AS period
      FROM current_reviews WHERE stars IS NOT NULL AND created IS NOT NULL)
GROUP BY ALL
