WITH listed AS (
    SELECT entry_id, list_sort(list_transform(review.scores, lambda s: {'place': coalesce(s.header_order, -1), 'header': s.review_header,
        'score': coalesce(trim(s.review_score), '') || coalesce(trim(s.score_suffix), '')}))[-1] AS last
    FROM partner_feed WHERE kind = 'review' AND entry_id IS NOT NULL AND issue_id IS NOT NULL),
rated AS (
    SELECT entry_id, CASE WHEN (last.place = 1 OR last.header IN ('Verdict', 'Ace Rating', 'ACE Rating')
            OR last.header LIKE 'Overall%' AND last.score NOT LIKE '%K)')
        AND regexp_full_match(last.score, '[0-9]+(\.[0-9]+)?(%|/100)?')
        THEN regexp_extract(last.score, '^[0-9.]+')::DOUBLE END AS rating FROM listed)
SELECT entry_id, count(*) AS reviews, count(rating) FILTER (rating <= 100) AS rated, avg(rating) FILTER (rating <= 100) AS rating
FROM rated GROUP BY entry_id HAVING count(rating) FILTER (rating <= 100) > 0
