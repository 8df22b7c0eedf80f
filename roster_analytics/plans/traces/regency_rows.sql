-- The rows of the regency sheet that stand for a regency or city.
SELECT * FROM regency_seats WHERE provinsi <> 'Menampilkan 1 sampai 508 dari 508 entri'
