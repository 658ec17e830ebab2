SELECT count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    avg(label) FILTER (split = 'train') AS train_positive_rate,
    avg(label) FILTER (split = 'test') AS test_positive_rate
FROM train_test_split
