-- The characters that trimming removes.
list_reduce(list_transform(
    [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288],
    lambda code: chr(code::INT)), lambda a, b: a || b)
