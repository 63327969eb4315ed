-- Every product snapshot row with an id, flattened, cleaned and banded.
SELECT
    *,
    CASE WHEN price < 20 THEN 'Budget' WHEN price < 100 THEN 'Mid-Range' ELSE 'Premium' END AS price_category,
    CASE
        WHEN rating_rate >= 4.5 THEN 'Excellent'
        WHEN rating_rate >= 3.5 THEN 'Good'
        WHEN rating_rate >= 2.5 THEN 'Average'
        ELSE 'Poor'
    END AS rating_category
FROM (
    SELECT
        record_no,
        make_timestamp(epoch_us(pulled_at)) AS pulled_at,
        id AS product_id,
        title,
        TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS price,
        description,
        array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(category), ' ')], ' ') AS category,
        image,
        rating.rate AS rating_rate,
        rating.count AS rating_count
    FROM product_snapshots
    WHERE id IS NOT NULL
)
