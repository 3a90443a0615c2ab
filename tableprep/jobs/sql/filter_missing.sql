SELECT * FROM screenings WHERE snack_revenue IS NULL OR isnan(snack_revenue)
