-- uses: exposure_halves_index
SELECT * FROM exposure_halves_index
