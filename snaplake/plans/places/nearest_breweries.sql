SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id)::INT AS neighbour_rank, neighbour_id,
    distance_m
FROM distances
WHERE distance_m <= 2000
QUALIFY neighbour_rank <= 3
