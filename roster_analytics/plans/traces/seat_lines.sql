-- The lines of the two long seat tables under their tier.
SELECT *, 'DPR RI' AS jenis_dapil FROM national_seats
UNION ALL
SELECT *, 'DPRD PROVINSI' FROM provincial_seats
