SELECT monthname(make_date(2001, n::INT, 1)) AS month, n::INT AS month_num FROM range(1, 13) AS numbers(n)
