SELECT * FROM passengers_train
