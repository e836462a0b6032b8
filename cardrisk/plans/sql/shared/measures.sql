SELECT if(i = 0, 'amount', 'v' || i) AS column_name FROM range(29) places(i)
