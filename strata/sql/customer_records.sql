-- Every customer snapshot row with an id, flattened and cleaned.
SELECT
    record_no,
    make_timestamp(epoch_us(pulled_at)) AS pulled_at,
    id AS customer_id,
    username,
    email,
    phone,
    name.firstname AS first_name,
    name.lastname AS last_name,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(address.city), ' ')], ' ') AS city,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(address.street), ' ')], ' ') AS street,
    address.number AS street_number,
    address.zipcode AS zipcode,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(name.firstname), ' ')], ' ') || ' '
        || array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(name.lastname), ' ')], ' ') AS full_name,
    contains(email, '@') AS is_valid_email
FROM customer_snapshots
WHERE id IS NOT NULL
