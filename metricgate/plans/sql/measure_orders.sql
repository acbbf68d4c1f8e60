SELECT Month, Region, Department, Orders FROM fact
