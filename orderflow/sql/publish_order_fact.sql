SELECT * FROM pub_fact
