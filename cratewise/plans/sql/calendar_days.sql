SELECT DATE '2024-01-01' + range::INT AS date FROM range(731)
